"""Machine learning models for the catalog, trained on the cluster on all rows, terms and labels."""
