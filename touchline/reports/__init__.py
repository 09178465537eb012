"""The fifteen standard reports, the jobs that publish them, and a runner for ad hoc SQL scripts."""
