from collections import defaultdict


def find_connected_components(memberships):
    """Map each member to the smallest member of its component, by flood fill over (member, shared value) pairs."""
    values_by_member = defaultdict(set)
    members_by_value = defaultdict(set)
    for member, value in memberships:
        values_by_member[member].add(value)
        members_by_value[value].add(member)
    component_ids = {}
    for root in sorted(values_by_member):
        stack = [root]
        while stack:
            member = stack.pop()
            if member not in component_ids:
                component_ids[member] = root
                for value in values_by_member[member]:
                    stack.extend(members_by_value.pop(value, ()))
    return component_ids
