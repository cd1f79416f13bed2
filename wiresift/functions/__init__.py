"""Pure, row-level column expressions that do not depend on the session time zone."""
