"""Finance reports: balances, arrears, ledgers, collections and receipt audits."""
