"""Mobile-money statement processing and reconciliation against receipts."""
