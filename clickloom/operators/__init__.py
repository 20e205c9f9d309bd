"""DataFrame transformations. Operators require only the columns they read and never create or stop a SparkSession."""
