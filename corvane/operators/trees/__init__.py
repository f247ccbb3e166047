"""Exact decision trees using the entropy criterion.

Each node splits on the feature and observed value with the highest information gain, even if the
gain is zero. Rows with ``value <= threshold`` go left, and both children must be non-empty. Ties
are broken by feature order, then by lowest value. A leaf predicts its majority class, choosing
the lowest label on a tie.

MLlib's decision tree cannot do this: it bins values, splits at midpoints and limits depth to 30.
"""
