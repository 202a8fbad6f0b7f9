"""Raw feed audits and per-ad analysis of observations over time."""
