-- uses: current_snapshots
WITH baseline(setting, path, name, wanted) AS (
    VALUES
        (1, 'HKLM:\SYSTEM\CurrentControlSet\Control\SecurityProviders\SCHANNEL\Protocols\TLS 1.2\Client',
         'Enabled', '1'),
        (2, 'HKLM:\SYSTEM\CurrentControlSet\Control\SecurityProviders\SCHANNEL\Protocols\TLS 1.2\Client',
         'DisabledByDefault', '0'),
        (3, 'HKLM:\SYSTEM\CurrentControlSet\Control\SecurityProviders\SCHANNEL\Protocols\TLS 1.2\Server',
         'Enabled', '1'),
        (4, 'HKLM:\SYSTEM\CurrentControlSet\Control\SecurityProviders\SCHANNEL\Protocols\TLS 1.2\Server',
         'DisabledByDefault', '0'),
        (5, 'HKLM:\SOFTWARE\Microsoft\.NETFramework\v4.0.30319', 'SchUseStrongCrypto', '1'),
        (6, 'HKLM:\Software\Microsoft\CCM\Logging\@GLOBAL', 'LogLevel', '1'),
        (7, 'HKCU:\Software\Microsoft\Office\16.0\Outlook\options\general', 'DelegateWastebasketStyle', '4')
), compared AS (
    SELECT
        machine_id,
        setting,
        [e.value FOR e IN coalesce(registry, [])
         IF lower(e.path) = lower(b.path) AND lower(e.name) = lower(b.name)] AS found,
        list_filter(found, lambda v: v IS DISTINCT FROM wanted) AS wrong
    FROM current_snapshots, baseline b
)
SELECT machine_id, setting,
       CASE WHEN len(found) = 0 THEN 'MISSING' WHEN len(wrong) = 0 THEN 'OK' ELSE 'DIFFERENT' END AS status,
       list_min(wrong) AS wrong_value
FROM compared
