"""DataFrame → DataFrame building blocks of the settlement jobs and reports."""
