"""Data quality reports that detect faulty readings, sensors and stations before aggregation masks them."""
