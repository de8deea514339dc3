"""The joint topic model, which fits topics to user-doc edits while regularizing them towards doc content.

`settings` defines the objective and training schedule, and `objective` evaluates the objective on DataFrames.
`batches` draws the samples and `agenda` regroups them by node. `training` sets up gradient descent, `step`
applies individual updates and `fit` runs the training loop. `coverage` checks whether a schedule is long
enough for a given matrix.
"""
