"""DataFrame-to-DataFrame operators: cleaning, ledger, advice, reports, statistics, forecast."""
