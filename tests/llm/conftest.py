from hypothesis import HealthCheck, settings

# Disable timing checks: these tests share the machine with a Spark session, so run times are unreliable.
settings.register_profile(
    "beside_spark",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    database=None,
)
settings.load_profile("beside_spark")
