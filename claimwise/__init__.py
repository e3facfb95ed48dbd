"""Claim risk scoring and monitoring on Spark.

The package turns raw claim, decision and outcome messages into typed tables,
builds event-time features per member, provider and policy, keeps latest-value
and point-in-time feature snapshots, trains and applies a boosted-tree risk
model, turns scores into APPROVE / REVIEW / DECLINE decisions and reports on
rates, drift, latency and outcomes.  Every operator is a function from
DataFrames to a DataFrame, so the same code runs in batch and, where Spark
allows, inside Structured Streaming queries.

Sub-packages:

* ``sources``   - reading message tables and streams, writing sinks.
* ``functions`` - column expressions shared by the operators (JSON fields,
  timestamp parsing, time buckets, decisions).
* ``operators`` - the table operators themselves.
* ``plans``     - complete jobs that read the input tables and run operators.
* ``streaming`` - Structured Streaming jobs.
"""

__all__ = ["session"]
