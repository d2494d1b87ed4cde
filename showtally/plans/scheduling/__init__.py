"""Schedule checks: screening statuses, missing films, watchlist compliance and audits."""
