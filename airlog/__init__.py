"""airlog: a Spark-native engine for TV promo airing logs.

It reads vendor feed files whose headers drift, conforms and filters their lines,
labels every airing from small lookup tables (owner, time zone, week part, daypart),
and builds the weekly station report together with the dashboard summaries and the
data-quality audits that go with it.  Every step is a DataFrame -> DataFrame
function built from native Spark expressions.
"""

__version__ = "0.1.0"
