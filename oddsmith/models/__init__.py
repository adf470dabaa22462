"""Models trained in distributed passes, where each task reduces its rows to small partial sums.

Only aggregates and model parameters leave the executors. Related fits, such as cross-validation
folds, share the same passes over the data.
"""
