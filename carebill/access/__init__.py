"""Role-based access auditing, computed from the statement log.

These jobs only audit access; the platform that serves the data must enforce it. Names are matched
exactly, and access is denied by default.
"""
