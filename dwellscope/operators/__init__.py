"""DataFrame-to-DataFrame operators: readings, geofence, dwell, routes and reports."""
