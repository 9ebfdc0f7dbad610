"""Healthcare and life sciences: home monitoring, triage, vaccine batches and bioreactors."""
