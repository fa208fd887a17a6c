"""DataFrame-to-DataFrame operators over landed responses and the documents in them."""
