"""Machine learning jobs on the catalogue: similarity search, clustering, prediction and imputation."""
