"""Exit codes that report a job's outcome to the scheduler."""

# All checks passed.
OK = 0
# The job completed but found a failed tenant-day or a stale feed.
FINDINGS = 1
# The job did not run because its arguments are invalid or match no tenants.
INVALID_ARGUMENTS = 2
# At least one part of the job failed to complete.
CRASHED = 3
