"""Jobs that analyze push activity on a code-hosting site by user, repository and employee status.

Event types and logins are matched exactly, including case and whitespace. Unless a job states
otherwise, events are not deduplicated, so an event delivered twice counts twice.
"""
