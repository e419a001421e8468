"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from airlog.session import stored

__all__ = ["stored"]
