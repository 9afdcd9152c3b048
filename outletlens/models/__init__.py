"""Sales model: ordered split, preprocessing, training, scoring and factor attribution on Spark ML."""
