"""Plans built from the operators: the star schema, reports, audits and loads."""
