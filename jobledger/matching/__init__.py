"""Record linkage between employers and directory listings."""
