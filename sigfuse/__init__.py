"""sigfuse: incident-signal correlation on Spark.

Operations signals (tickets, logs, alerts) from separate systems often
describe the same incident.  This package scores their priority with
keyword rules, classifies them from text embeddings, links similar signals
that are close in time, clusters the links into incidents and fuses each
cluster into one report.  Every operator is a DataFrame-in, DataFrame-out
function that Catalyst plans; Python runs only inside Arrow-batched kernels
where a matrix product beats row-at-a-time expressions.
"""

__all__ = ["session"]
