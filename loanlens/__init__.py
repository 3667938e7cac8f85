"""loanlens: consumer-loan delinquency analytics on Apache Spark.

The library turns four loan-book tables (borrowers, credits, installment
payments and app events) into quality audits, cleaned tables, an early
delinquency label, digital-behaviour features, an analytic dataset, portfolio
reports, business insights, dashboard tables and a Spark ML default-risk
scorer.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
from Spark SQL expressions; nothing is collected to the driver except scalars
needed to configure a model.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
