"""marketlake: a Spark-native lake for daily market bars.

Raw vendor bars are landed as text (Bronze), cleaned into one typed bar per date and
ticker (Silver), enriched with per-ticker indicators (Gold) and served to dashboards.
Every transform is a DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
