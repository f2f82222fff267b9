"""millwright: manufacturing operations analytics on Apache Spark.

Turns sensor telemetry, raw stream messages, workforce punches, the alert log
and plant master data into machine-health scores, statistical and
multivariate anomaly alerts, remaining-life estimates, schedule analytics,
capacity answers and data-quality reports.

Every operator is a plain ``DataFrame -> DataFrame`` function built on the
public PySpark API, so it composes into one lazy plan that Catalyst optimises
and that runs the same on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
