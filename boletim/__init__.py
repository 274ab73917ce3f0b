"""boletim: school-records analytics on Spark.

Loads raw school extracts (students, schools, enrolments, attendance,
assessments), stages them into typed relations, derives per-student outcomes
and pass-rate marts, checks data-quality contracts, profiles and explores the
data, and keeps staging and marts current from streams and increments.

Every job is a composition of DataFrame operations; nothing is collected to
the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
