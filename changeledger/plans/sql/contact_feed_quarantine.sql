-- Contact changes failing the stored contact_feed rule set, with failures by severity in rule order.
WITH dup AS (
  SELECT customer_id, channel, changed_at FROM contact_cdc
  WHERE customer_id IS NOT NULL AND channel IS NOT NULL AND changed_at IS NOT NULL
  GROUP BY customer_id, channel, changed_at HAVING count(*) > 1),
annotated AS (
  SELECT c.*,
    list_filter([
      CASE WHEN c.customer_id IS NULL OR c.customer_id = ''
           THEN {'name': 'contact_customer_present', 'message': 'Column ''customer_id'' value is null or empty'} END,
      CASE WHEN NOT (c.op IN ('I', 'U', 'D'))
           THEN {'name': 'contact_op_known', 'message': 'op must be I, U or D'} END,
      CASE WHEN c.changed_at IS NULL
           THEN {'name': 'contact_changed_at_present', 'message': 'Column ''changed_at'' value is null'} END,
      CASE WHEN d.customer_id IS NOT NULL
           THEN {'name': 'contact_key_time_unique',
                 'message': 'Value of columns [customer_id, channel, changed_at] is not unique'} END
    ], lambda x: x IS NOT NULL) AS _errors,
    list_filter([
      CASE WHEN NOT (c.channel NOT IN ('phone', 'sms') OR c.address LIKE '+%')
           THEN {'name': 'contact_phone_shape', 'message': 'phone numbers start with +'} END
    ], lambda x: x IS NOT NULL) AS _warnings
  FROM contact_cdc c
  LEFT JOIN dup d ON c.customer_id = d.customer_id AND c.channel = d.channel AND c.changed_at = d.changed_at)
SELECT customer_id, channel, address, verified, opt_in, tags, op, changed_at, _errors, _warnings
FROM annotated WHERE len(_errors) + len(_warnings) > 0
