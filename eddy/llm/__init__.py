"""Training-data operators: chat examples, page and host filters, near duplicates, personal data, licences and mixing."""
