-- The JSON text agrees letter for letter as long as the export sorts the members of an object.
SELECT document ->> 'order_id' AS order_id,
       nullif((document -> '$.items[0]')::VARCHAR, 'null') AS item_1,
       nullif((document -> '$.items[1]')::VARCHAR, 'null') AS item_2,
       nullif((document -> '$.items')::VARCHAR, 'null') AS all_items,
       try_cast(regexp_extract(document ->> '$.items[0].item_id', '^-?\d+$') AS INTEGER)
           AS item_1_item_id,
       try_cast(regexp_extract(document ->> '$.items[1].item_id', '^-?\d+$') AS INTEGER)
           AS item_2_item_id,
       document ->> '$.items[0].details.brand' AS item_1_brand
FROM order_documents
