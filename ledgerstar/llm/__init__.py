"""Text operators for preparing training data: each module holds one operator on whole tables of texts."""
