-- The countries that the report shows by name.
SELECT unnest(['US', 'JP', 'UK', 'DE', 'KR', 'CA', 'AU', 'FR', 'CN', 'IT', 'BR']) AS country
