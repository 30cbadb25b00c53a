"""Command-line interface with one subcommand per job, for use by `spark-submit` or a scheduler."""
