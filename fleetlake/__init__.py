"""fleetlake: a Spark-native data lake for connected-vehicle telemetry.

The package lands raw vehicle messages as a Bronze table, cleans them into
Silver, derives each vehicle's last known state (Gold), ranks the fastest
vehicles in every UTC hour, scans text columns for SQL-injection strings and
profiles and checks each layer.  Every operator is a lazy DataFrame-to-DataFrame
function built from Spark SQL expressions, so Catalyst plans the work and the
same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
