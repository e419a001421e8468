"""DataFrame -> DataFrame operators of the airing-log pipeline."""
