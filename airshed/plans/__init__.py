"""Multi-step batch jobs. Each writes its tables and a report to an output folder."""
