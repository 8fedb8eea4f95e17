"""Personal data: generators propose spans, boosted trees judge them, and the chosen ones are redacted.

Detection and redaction are a single projection of built-in expressions: no Python runs on the
executors, and nothing is shuffled.
"""
