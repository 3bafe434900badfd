"""Group-booking outcome analytics and camera-frame processing as PySpark jobs."""
