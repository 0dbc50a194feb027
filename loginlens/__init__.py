"""loginlens: SSH authentication analytics on Spark.

Raw OpenSSH log lines become typed login events; trailing-window rules find
brute force, password spraying and successful logins after failures; alerts
are ranked, annotated and exported.  See ``loginlens.plans`` for the jobs.
"""
