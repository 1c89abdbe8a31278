"""Plans of the outreach run: masters, doctors, targets and opportunities."""
