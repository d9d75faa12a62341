-- Every vocabulary term with its keys and display name.
SELECT kind, term_id, slug, code, display_name FROM vocab_terms
