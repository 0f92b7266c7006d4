"""`pyspark.ml` preprocessing stages that can be fitted once, saved and applied to new trips."""
