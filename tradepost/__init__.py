"""tradepost: analytics, integrity audits and command settlement for an
escrow-backed online marketplace, written as Spark DataFrame jobs.

Sub-packages:
  sources    declared table schemas, table loading, the request log
  functions  column expressions (text folding, check digits, field rules, money)
  operators  reusable DataFrame operators (first-per-key, skew-safe running sums)
  plans      the queries and settlement jobs, one function per result
  streaming  Structured Streaming versions of the log-driven jobs
"""

__version__ = "0.1.0"
