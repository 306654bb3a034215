"""DataFrame operators: relational building blocks, keyed sampling, exact-size
splits, joins that exploit table layout, geofence matching, map classes,
corrections merging, feature preparation, models, evaluation and tuning."""
