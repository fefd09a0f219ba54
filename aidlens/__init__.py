"""aidlens: a Spark-native toolkit for student-aid cohort analytics.

It ingests yearly applicant and award extracts, checks them against data
contracts, builds a labelled and de-identified cohort, profiles it, trains and
compares classifiers, scores and explains whole tables or streams, and
monitors drift and model decay between periods.  Every job is written with
Spark DataFrames, MLlib or Structured Streaming.
"""

__all__ = ["session"]
