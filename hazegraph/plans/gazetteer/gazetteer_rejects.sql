SELECT line_no, line_text, n_fields, reason FROM typed_lines WHERE reason IS NOT NULL
