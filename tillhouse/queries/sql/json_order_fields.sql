SELECT source_file, document ->> 'order_id' AS order_id,
       document ->> 'order_status' AS order_status, document ->> 'gift_note' AS gift_note
FROM order_documents
