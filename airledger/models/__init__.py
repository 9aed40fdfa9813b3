"""Models trained on the readings, with features built in Spark and fitted with Spark ML.

Predictive models take a ``cutoff`` date: they train on data before it and predict from that date
onwards, so their output is always out-of-sample.
"""
