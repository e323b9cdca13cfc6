"""DataFrame operators: validation, team-game derivations and reports."""
