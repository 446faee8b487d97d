"""Where data comes from and goes to: message topics, the labelled history,
named Parquet tables and the model registry."""
