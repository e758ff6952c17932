"""Data quality audits that report what each layer's rules drop, merge, modify or misinterpret."""
