"""Payment fraud scoring on Spark: decode transaction messages, label and keep
training history, train and evaluate a random forest, score tables and streams,
and turn flagged transactions into alerts and notifications."""

__version__ = "0.1.0"
