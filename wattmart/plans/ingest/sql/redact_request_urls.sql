-- Request addresses without their access keys.
SELECT response_id, feed AS source_name,
       regexp_replace(request_url, '([?&]api_key=)[^&]+', '\1REDACTED', 'g') AS source_ref,
       source_ref != request_url AS was_redacted
FROM feed_pages
