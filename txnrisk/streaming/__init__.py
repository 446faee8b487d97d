"""The three chained streams (scoring, alerting, notifying) and how to run them."""
