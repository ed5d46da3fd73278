"""PII detection with weak supervision: labelers vote on candidate spans, and a classifier is trained on the votes."""
