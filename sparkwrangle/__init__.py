"""Spark-native table wrangling: loading, cleaning, joining, reshaping, ranking,
report and chart numbers, feature preparation, model fitting, text preparation
and image, frame and audio tables, all as DataFrame-in, DataFrame-out jobs.
"""

__version__ = "0.1.0"
