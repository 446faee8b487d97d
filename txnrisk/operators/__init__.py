"""DataFrame-to-DataFrame steps: dedupe, split, model, metrics, alerts, synthesis.

Each works the same on a table and on a stream where the step makes sense on
a stream.
"""
