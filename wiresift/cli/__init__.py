"""CLI with one command per job. Commands only read inputs and forward options."""
