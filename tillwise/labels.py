"""Label and code constants for the loyalty scheme."""

# Values of affiliation_type.
IN_GROUP = "集團內"
OUT_OF_GROUP = "集團外"

# Fallback merchant name, category and channel for sellers that match no rule.
OTHER = "其他"

# Name, category and channel of the group's own chain, which issues all POS receipts.
OWN_STORE = "OwnStore"
CONVENIENCE_STORE = "超商"
OFFLINE = "線下"

# The job_id that identifies a POS record as a sale.
SALE_JOB_ID = "23"

# The seq_number of the detail line that marks an invoice as issued in the group.
FIRST_LINE = "001"

# Values of source_feed.
RECEIPT_FEED = "pos"
INVOICE_FEED = "einvoice"
