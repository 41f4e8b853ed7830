"""Read-only reports on players, teams and the league."""
