"""Reports over the models and the log: context, teams, clean-up, cost, capacity and trends."""
