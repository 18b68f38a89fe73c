"""Run data quality checks on the silver forms and route each site's issues to its recipients.

A check *flags* records. A flag assigned to a site is a *finding*. Findings are grouped by check, site and field
into *issues*, and each issue is one row of the report.
"""
