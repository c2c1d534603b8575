"""barworks: Spark jobs for market price bars.

The library turns raw minute-bar archives and live quote payloads into a
bronze table of typed bars, rolls them up into a silver table of daily
summaries, and derives gold metrics (a row-based moving average and a daily
volatility ratio) plus the headline figures and chart series a dashboard
shows.  Every operator works per instrument (``symbol``) and is written with
built-in DataFrame expressions so that Catalyst plans it and the work is
spread over the cluster.
"""

__version__ = "0.1.0"
